"""Run with ``python -m marquee``, or pass this file to ``spark-submit``."""

from marquee.cli import main

raise SystemExit(main())
