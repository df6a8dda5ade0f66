"""Entry point for `python -m reelmill` and spark-submit."""

from reelmill.cli import main

raise SystemExit(main())
