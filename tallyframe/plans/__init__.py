"""Jobs: each public job takes ``(spark, base_dir)``, reads the raw tables
under ``base_dir`` and returns its result as a DataFrame. The building
blocks they chain are DataFrame-to-DataFrame functions in the same modules.
"""
