"""Operations on text corpora for training data: filtering, de-duplication, mixing and tokens.

Each module holds one operator with its general interface and a thin query
``(spark, tables_dir) -> DataFrame`` that applies it to the whole ``documents``
table. Nothing outside this subpackage imports it.
"""
