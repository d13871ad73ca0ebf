import sys

from linksieve.cli import main

sys.exit(main())
