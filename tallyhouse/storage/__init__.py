"""Tables on shared storage: data lake layers, safe overwrites, listings and views."""
