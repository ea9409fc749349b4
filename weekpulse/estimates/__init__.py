"""Estimates from sketches and samples, which trade a known error for much smaller shuffles."""
