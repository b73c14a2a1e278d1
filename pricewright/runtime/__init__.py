"""What every job shares: the session, shared storage, size checks and skew-safe joins."""
