"""The jobs: functions of ``(spark, data_dir)`` that read the landed tables,
write zone tables where a job maintains them and return a DataFrame."""
