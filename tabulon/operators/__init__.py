"""DataFrame -> DataFrame operators over observation and cell tables."""
