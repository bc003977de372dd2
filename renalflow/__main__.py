import sys

from renalflow.cli import main

sys.exit(main())
