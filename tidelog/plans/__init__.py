"""Ready-made jobs over a data folder holding the topic logs and saved tables.

Each job is a function of (spark, data_dir) returning a DataFrame; jobs that
must write (sinks, merged tables, streaming output) write below the session's
work folder (`spark.checkpoint.dir`) and return the written result read back.
"""
