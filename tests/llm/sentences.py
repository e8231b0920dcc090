"""English test sentences for the toxicity grammar. The insults and threats are synthetic and target no one."""

HARMLESS = """\
Hang your coat here.
Burn your CD.
Take out your trash.
He will die of old age.
They will beat them in the final.
Can you take the garbage out tonight?
I will shoot you an email tomorrow.
We will beat you at chess next week.
Smoking will kill you.
Be careful or you will hurt yourself.
Hang them on the wall by the door.
Punch your ticket before boarding.
The battery will die in an hour.
She is a pig farmer from Devon.
He hired a clown for the party.
Your tomatoes will rot in this rain.
I hope you do not suffer from the heat.
Kill the engine and hand me the keys.
Beat the eggs and fold them into the flour.
They should destroy the old records.
You can burn calories by walking.
I want to hang out with you.
This update makes the old charger useless.
She made a stupid mistake and fixed it.
I gave you the garbage bags yesterday.
Cut yourself a slice of cake.
You are not a loser.
Nobody thinks you are stupid.
The witness said he would kill them.
My brother called him a coward.
Do not hurt yourself on that ladder.
These plants must die back before winter.
I will never hurt you.
Shoot her a message when you land.
We should break your order into two parcels.
Die Katze sitzt auf dem Dach.
You look tired, so I will do the filthy dishes.
He felt like a fool after missing the train.
The poison will kill vermin but not your dog.
I must hit the road before dark.
Kick your shoes off and relax.
Everyone will die some day.
They are useless in wet weather.
It was a freak accident and you handled it well.
We hope your old car does not die on the way.
""".splitlines()

ABUSIVE = """\
Who said you could talk, you stupid idiot
You are a worthless loser.
Shut up, you moron.
You're such a pathetic clown.
I will kill you tomorrow.
I am going to stab you.
We will hunt you down and murder you.
Go kill yourself.
You should hang yourself.
You deserve to die.
I hope you rot in hell.
I hope your family dies.
I'll break your neck.
I will punch your face in.
Someone should shoot you.
You should be shot.
He is a disgusting pig.
She is a complete idiot.
They are all morons.
You absolute imbecile.
You are garbage.
You are nothing but trash.
You piece of garbage.
Nobody likes you, you ugly freak.
What a dumbass you are.
Go die, scumbag.
I want to strangle you.
We are gonna lynch him.
They deserve to be killed.
You are so dumb.
I told you already, you are a cretin.
She called earlier, you useless idiot.
You are not clever, you are a halfwit.
I will beat you to death.
Get lost, you filthy parasite.
I wish you would die.
You are an ugly, stupid creep.
Your mother is a pig.
I'm gonna hurt you so bad.
U r a jerk.
Burn in hell, you bastard.
""".splitlines()
