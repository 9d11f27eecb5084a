"""The archive job and its reports, composed from the operators."""
