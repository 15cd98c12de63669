"""Runnable jobs: each reads the stored tables under a data folder and returns
its result as a DataFrame.  Jobs that change a table write it through a stage
under the shared folder named by ``spark.checkpoint.dir``.
"""
