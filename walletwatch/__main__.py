"""Entry point for `python -m walletwatch` and for spark-submit."""

from walletwatch.cli import main

if __name__ == "__main__":
    main()
