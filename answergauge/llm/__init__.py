"""Text corpus preprocessing for language-model training.

Every operator takes a DataFrame with ``doc_id`` and ``text`` columns. Unless documented otherwise:

- words are delimited by ASCII whitespace, and null text is treated as empty;
- ids may be duplicated or null, and null ids sort last;
- each input row produces one result, and empty input produces empty output;
- extra columns do not affect the result, regardless of their names.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
