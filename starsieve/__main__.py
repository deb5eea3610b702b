import sys

from starsieve.cli import main

sys.exit(main())
