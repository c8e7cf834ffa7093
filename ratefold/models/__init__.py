"""Rating models: fitting, scoring, tuning and recommending."""
