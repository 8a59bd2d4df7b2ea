"""Jobs. Each public job takes ``(spark, tables_dir)``, reads the raw tables it needs from
``tables_dir`` and returns its result as a DataFrame; jobs with side outputs (tables, logs,
models, files) write them under the shared work folder (``tillcast.session.work_folder``)."""
