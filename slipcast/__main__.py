"""Entry point for ``python -m slipcast`` and ``spark-submit``."""

from slipcast.cli import main

if __name__ == "__main__":
    main()
