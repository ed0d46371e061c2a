"""Entry points over a folder of raw tables: one function per report
(``catalog``) and the writing jobs (load, model build, exports, validation,
statistics summary, dashboard document, incremental merge)."""
