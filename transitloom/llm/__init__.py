"""Operators that turn crawled pages and documents into training data for language models.

Documents are rows with `doc_id` and `text`; pages are rows with `page_id`, `url` and `html`. Unless
documented otherwise, null text is treated as empty, null and duplicate IDs pass through unchanged,
extra columns are ignored regardless of name, and empty input produces empty output.
"""

import sys

from transitloom.execution import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])
