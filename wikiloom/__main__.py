import sys

from wikiloom.cli import main

sys.exit(main())
