"""Operators that prepare text corpora for training language models.

Python functions of this subpackage travel to the executors with their code,
so a cluster needs no installed copy of it.
"""

from quarry.session import ship_with_tasks

ship_with_tasks(__name__)
