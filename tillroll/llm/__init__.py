"""Operators that prepare text corpora for training language models.

Each module holds one operator as a function of DataFrames; :mod:`jobs` names
the runs over the stored tables.  Functions of this package travel to the
Python workers by value, so executors need no installed copy.
"""

import sys

from tillroll.session import ship_by_value

ship_by_value(sys.modules[__name__])
