"""Statistical billing models for lines and providers where simple peer group comparisons perform poorly."""
