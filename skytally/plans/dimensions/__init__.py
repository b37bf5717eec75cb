"""Dimensions that track airport and carrier identities across name and code changes."""
