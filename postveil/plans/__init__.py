"""End-to-end jobs that take storage paths, run the operators and publish the results in a safe order."""
