"""Member identity resolution and monthly assignment status, cohort and risk score."""
