"""Entry point for `python -m ratefold`."""

from ratefold.cli import main

if __name__ == "__main__":
    main()
