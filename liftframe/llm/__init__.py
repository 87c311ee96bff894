"""Text corpus preprocessing for language model training: filtering, deduplication and tokenization.

Operators take a DataFrame of documents with the columns ``doc_id`` (an integer) and ``text``.
Unless an operator documents otherwise:

- null text is treated as an empty string, and empty input produces an empty result;
- a null ``doc_id`` is passed through unchanged and sorts after all other ids;
- every row is a separate document, even if it shares an id with or fully duplicates another row;
- extra columns never affect the result, and are overwritten by output columns of the same name;
- texts are processed whole, so a task's memory usage is proportional to its longest text.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
