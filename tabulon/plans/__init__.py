"""Plans: jobs over a folder of landed tables, each returning a lazy DataFrame.

Every plan takes (spark, data_dir) plus keyword parameters with the defaults a
standard report uses, reads the landed tables it needs and composes operators.
"""
