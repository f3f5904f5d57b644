"""Jobs: operators composed over the raw tables of one data folder."""
