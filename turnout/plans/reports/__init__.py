"""The three hourly reports: single runs, rolling runs over all history, and stored documents."""
