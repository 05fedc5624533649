"""Preparing text corpora for language-model training: duplicates, benchmark
leaks, language, scoring, token counts, packing and sharding.

Every operator takes a DataFrame and the names of its id and text columns, reads
only the columns it needs, and returns a DataFrame.  Other columns of the input
may have any name.  Intermediate tables go to the folder that
`spark.checkpoint.dir` names, which all executors share.
"""
