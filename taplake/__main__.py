"""CLI entry point: run ``python -m taplake``, or pass this file to ``spark-submit``."""

from taplake.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
