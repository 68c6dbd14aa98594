SELECT * FROM ride_faults
