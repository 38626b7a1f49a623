import sys

from boxline.cli import main

sys.exit(main())
