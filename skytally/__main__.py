"""Entry point for running the CLI with `python -m skytally` or `spark-submit`."""

from skytally.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
