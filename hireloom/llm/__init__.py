"""Text preparation for language models: filtering, deduplication, mixing, tokenization, archiving and search."""

import copyreg
import struct
import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
copyreg.pickle(struct.Struct, lambda layout: (struct.Struct, (layout.format,)))
