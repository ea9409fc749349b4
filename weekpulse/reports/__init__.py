"""Weekday and weekend reports showing which activity changes at weekends and which is steady."""
