"""Jobs and reports for the hiring data, composed from the operators."""
