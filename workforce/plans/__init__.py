"""Reports and jobs built from the operators.

* ``employees``  reports over the employee snapshot;
* ``logins``     reports over the login event log (alone or joined to the snapshot);
* ``changes``    the HR change feed: merge, history, as-of replay, validation;
* ``attrition``  the attrition model (Spark ML) and its scores;
* ``pipeline``   the employee reporting job and its ``journal``;
* ``sql``        reference SQL of the reports, used by the test suite.
"""
