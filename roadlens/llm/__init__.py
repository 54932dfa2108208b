"""Preparation of text corpora for language-model training, as Spark jobs over document tables."""

import sys

from roadlens.session import ship_by_value

ship_by_value(sys.modules[__name__])
