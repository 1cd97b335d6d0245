"""Operations for preparing text corpora: encoding, deduplication, filtering, packing.

Every operator takes a DataFrame and column names and returns a DataFrame.
Beside each operator stands a job ``(spark, base_dir)`` that applies it to a
whole stored table. Rows with a null text count as empty texts.
"""
