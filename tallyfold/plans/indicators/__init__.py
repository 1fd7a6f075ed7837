"""Jobs that compute dashboard indicators for all areas."""
