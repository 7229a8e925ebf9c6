"""Entry point for `python -m routebeat` and for `spark-submit`."""

from routebeat.cli import main

if __name__ == "__main__":
    main()
