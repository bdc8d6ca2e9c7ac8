"""Domain jobs: each module turns raw tables into modelled tables and answers.

Every public ``*_query(spark, tables_dir)`` function reads the tables it needs
from a folder of Parquet tables and returns a DataFrame; the other functions
take DataFrames so they compose and test on small inputs.
"""
