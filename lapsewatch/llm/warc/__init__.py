"""WARC archives (ISO 28500) and a two-level index that locates any capture in two range reads.

Tasks access files through PyArrow, so the files must be on a filesystem that PyArrow supports and
all executors can reach, such as HDFS, S3 or a shared mount. Each task attempt writes its own files
and only those from the successful attempt are referenced, so retries cannot corrupt an archive.
"""
