"""Operators that prepare a text corpus for training language models.

- text extraction: ``warc``, ``html_text``
- quality scoring: ``quality_rules``, ``site_quality``, ``toxicity``, ``katz``
- cleaning: ``simhash``, ``decontamination``, ``secret_scan``
- tokenization: ``bpe``

Each operator reads only the columns listed in its docstring, usually an integer ``doc_id`` and
``text``, and ignores all others regardless of name. IDs may be null or duplicated: results have
one row per input row, and filters preserve the input schema. Null text is treated as empty, and an
empty table produces an empty result. ``queries`` binds the operators to a folder of tables. The
rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

from closequarters.sources import task_files

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(task_files)
