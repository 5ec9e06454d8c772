"""Entry point for ``python -m platbook``."""

from platbook.cli import main

if __name__ == "__main__":
    main()
