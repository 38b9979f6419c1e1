FROM listed
