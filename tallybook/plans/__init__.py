"""Report definitions. Each is a function of (spark, data_dir) that binds an analysis to its input tables and settings.

Reports that write tables use a temporary directory and return the data read back from it. To persist those tables,
call the underlying job with your own output directory.
"""
