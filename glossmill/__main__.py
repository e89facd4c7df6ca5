"""Entry point for `python -m glossmill`."""

from glossmill.cli import main

if __name__ == "__main__":
    main()
