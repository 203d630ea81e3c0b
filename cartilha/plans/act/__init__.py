"""Jobs that turn pupil scores into a municipal ranking, map, segments and target alerts."""
