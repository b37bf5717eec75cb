"""Statistical models. Each is deterministic and produces an evaluation report."""
