"""Ready-made jobs over the project's tables; each takes ``(spark, folder)`` and returns a DataFrame.

``folder`` holds the tables as ``<name>.parquet``: ``socket_lines`` (received
text lines), ``word_events`` (keyed, weighted word records),
``topic_records`` (records read from a message log), ``offset_commits``
(consumer-group commits) and ``app_users``.
"""
