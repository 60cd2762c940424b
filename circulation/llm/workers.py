"""State that a reused Python worker keeps between tasks.

Functions shipped by value get fresh module globals in every task. What is
costly to build (a tokenizer and its word cache) is therefore kept in one
module object that lives as long as the worker process.
"""

import sys
import types

_HOME = "_corpus_worker_state"


def worker_state(key, make):
    """The object stored under ``key``, made by ``make()`` on first use."""
    home = sys.modules.setdefault(_HOME, types.ModuleType(_HOME)).__dict__
    if key not in home:
        home[key] = make()
    return home[key]
