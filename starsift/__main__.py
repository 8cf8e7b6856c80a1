import sys

from starsift.cli import main

if __name__ == "__main__":
    sys.exit(main())
