"""End-to-end jobs over a folder of tables. Each query function takes
``(spark, root)``, reads the tables it needs with declared schemas and returns a lazy
DataFrame; ``run_*`` functions also write their stored outputs."""
