"""Text corpus preprocessing for LLM training: extraction, filtering, deduplication, mixing and packing.

Each operator takes DataFrames and returns a DataFrame; ``queries`` applies them to a directory of tables.
"""

from ballotlens.runtime import pickle_module_by_value

pickle_module_by_value(__name__)
