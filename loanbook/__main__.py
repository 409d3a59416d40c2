import sys

from loanbook.cli import main

sys.exit(main())
