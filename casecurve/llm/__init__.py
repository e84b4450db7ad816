"""Operators for preparing language-model training data.

Each module holds one operator over a table of documents, pages or embeddings:

* ``top_k``: exact highest inner products (MaxScore);
* ``near_duplicates``: MinHash near copies of documents;
* ``packing``: token sequences of a fixed length;
* ``mixing``: sources mixed to target weights;
* ``archives``: WARC files and their capture index;
* ``embedding_duplicates``: near copies among vectors, through a graph index;
* ``personal_data``: e-mail and network addresses, card, phone and account numbers;
* ``language_model``: deleted-interpolation scores;
* ``toxicity``: toxic spans and document scores from a conditional random field;
* ``line_duplicates``: near copies of lines.

``jobs`` applies them to the tables of a folder.
"""

import sys

from pyspark import cloudpickle

# The functions of this package travel to the executors by value, so a cluster
# needs no installed copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
