"""Season reports, as DataFrame functions and stored SQL, and warehouse spot checks."""
