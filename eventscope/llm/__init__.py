"""Preparing training text for language models on Spark: quality scoring, near-duplicate and repeated
passage removal, benchmark decontamination, source mixing, sharding, token counts, language-model
scores, vector search and web archives.

Each module holds one operator of the form ``DataFrame -> DataFrame``; ``queries`` applies them to the
tables of a folder. Texts are read whole, nulls count as texts without words, and columns other than
the ones an operator names are ignored, so extra columns never clash.
"""

from eventscope import ship_code_by_value

ship_code_by_value()
