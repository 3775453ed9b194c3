"""Models fitted to the expression matrix.

Every fit is a sequence of Spark passes that reduce the rows to sufficient statistics. Only those
statistics and the parameters, whose size depends only on the number of genes, are collected to
the driver.
"""
