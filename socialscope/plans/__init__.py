"""Ready-to-run jobs over one data folder.

Each public function takes ``(spark, root)`` plus keyword parameters with the
documented defaults, reads the landed tables under ``root`` and returns a lazy
DataFrame.  They compose the operators in :mod:`socialscope.operators`; the
optional ``store`` arguments of the refresh jobs also write their outputs.
"""
