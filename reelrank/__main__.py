"""Entry point for ``python -m reelrank``. This file can also be passed to ``spark-submit``."""

from reelrank.cli import main

main()
