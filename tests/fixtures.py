"""A small listening log with one line per rule it pins down (made up for the tests)."""

GOLDEN_LINES = [
    '{"user_id":"u1","episode_id":"e1","timestamp":"2024-03-01T10:00:00Z","event_type":"play","duration":100}',
    '{"user_id":"u1","episode_id":"e1","timestamp":"2024-03-01T10:00:00Z","event_type":"play","duration":100}',
    '{"user_id":"u1","episode_id":"e1","timestamp":"2024-03-01T10:30:00Z","event_type":"pause"}',
    '{"user_id":"u1","episode_id":"e1","timestamp":"2024-03-01T11:00:01Z","event_type":"complete","duration":300}',
    '{"user_id":"u1","episode_id":"e2","timestamp":"2024-03-01T11:00:01Z","event_type":"play","duration":50}',
    '{"user_id":"u2","episode_id":"e1","timestamp":"2024-03-01T23:50:00","event_type":"play","duration":"60"}',
    '{"user_id":"u2","episode_id":"e1","timestamp":"2024-03-02T00:10:00+02:00","event_type":"seek","seek_to":75}',
    '{"user_id":"u2","episode_id":"e3","timestamp":"2024-03-05T08:00:00Z","event_type":"complete","duration":900}',
    '{"user_id":"u3","episode_id":"e2","timestamp":"2024-03-02T09:00:00Z","event_type":"complete","duration":40}',
    '{"user_id":"u3","episode_id":"e2","timestamp":"2024-03-02T09:05:00Z","event_type":"play","duration":null}',
    '{"user_id":"u3","episode_id":"e2","timestamp":"2024-03-02T09:05:00","event_type":"play","duration":10}',
    '{"user_id":"u3","episode_id":"e99","timestamp":"2024-03-02T09:10:00Z","event_type":"pause","duration":7}',
    '{"user_id":"u99","episode_id":"e1","timestamp":"2023-12-31T23:59:59Z","event_type":"play","duration":5}',
    '{"user_id":"u1","episode_id":"e1","timestamp":"2024-03-03T10:00:00Z"}',
    '{"user_id":"u1","episode_id":"e1","timestamp":"2024-03-03T10:00:00Z","event_type":"PLAY"}',
    '{"user_id":"u1","episode_id":"e1","timestamp":"","event_type":"play"}',
    '{"user_id":"u1","episode_id":"e1","timestamp":"2024-03-03 10:00:00","event_type":"play"}',
    '{"user_id":null,"episode_id":"e1","timestamp":"2024-03-03T10:00:00Z","event_type":"play"}',
    '{"user_id":"u1","timestamp":"2024-03-03T10:00:00Z","event_type":"play","duration":"abc"}',
    '{"timestamp":"soon","event_type":"rewind"}',
    '[1,2]',
]

GOLDEN_USERS = [("u1", "2023-02-01", "DE"), ("u2", "2023-03-01", "FR"), ("u3", "2023-04-01", "US"),
                ("u4", "2023-05-01", "US")]
GOLDEN_EPISODES = [("e1", "p1", "Pilot", "2023-06-01", 600), ("e2", "p1", "Cats, dogs", "2023-07-01", 900),
                   ("e3", "p2", "Finale", "2023-08-01", 1200)]
